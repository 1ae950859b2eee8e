"""Column-level building blocks: headers, dates, addresses, names and MIME bodies."""
