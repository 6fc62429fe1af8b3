"""Streaming jobs over the inbox. Files may arrive out of order or arbitrarily late; no watermark drops them.

State that grows with business volume is stored in warehouse tables rather than executor memory. Each micro-batch
reads and rewrites only the rows for the invoices, shipments or names it contains.
"""
