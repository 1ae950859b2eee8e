"""mailframe: a Spark-native engine for analysing large mail archives.

Raw RFC 822 messages are parsed into header, date, address and body
columns, cleaned into a small star schema (messages, persons, domains and
a recipient bridge) and queried with ordinary DataFrame and Spark SQL
operations.  Every job is a lazy DataFrame plan; nothing is collected to
the driver except tiny bounded side tables (bucket offsets, one-line
delimiter probes).
"""

__all__ = ["session"]
