"""The load pipeline: stage a batch of files, assign surrogate keys and merge the batch into each table.

`load` is the entry point. `batch` defines the plan types, `staging`, `keys` and `sub_shipments`
implement the steps shared by all plans, and the other modules contain the per-table plans.
"""
