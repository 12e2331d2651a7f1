"""tidemark: peak message-throughput analytics on Apache Spark.

The library turns a raw message log into daily peak-rate reports: messages
and segments per second over tumbling buckets of several widths, by channel,
sender type, provider and direction, with every subtotal.  Everything is a
DataFrame transform, so Catalyst plans one scan of the log however many
ranges, widths and subtotal levels a job asks for.
"""

__all__ = ["schema", "spec"]
