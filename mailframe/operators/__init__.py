"""DataFrame operators: parsing, contact cleaning, the warehouse model and reports."""
