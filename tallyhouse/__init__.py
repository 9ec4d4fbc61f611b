"""tallyhouse: a Spark-native retail warehouse.

Raw CSV drops pass a file gate, land as partitioned raw tables, become a typed
append-only history, and feed a star schema (type-2 dimensions, a line-grain
fact) and the revenue, retention, segment and churn marts. Governance logs
(gate verdicts, storage operations, loads, failed assertions) feed the
operational reports. Every step is a DataFrame transformation planned by
Catalyst; Python runs on executors only where a per-file helper is needed.
"""

__all__ = ["contracts"]
