"""DataFrame -> DataFrame operators that make up the throughput reports."""
