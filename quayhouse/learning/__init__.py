"""Models trained on the fact tables. They are represented as tables of aggregates, fitted and applied with joins."""
