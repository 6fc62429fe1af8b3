"""Declarative definitions of the warehouse tables and the mappings from XML elements to columns."""
