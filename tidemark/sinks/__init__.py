"""Writers: CSV folders, catalog tables and JDBC tables."""
