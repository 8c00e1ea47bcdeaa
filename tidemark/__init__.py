"""tidemark: a Spark-native market-and-conflict-events lake.

Landed stock price snapshots, oil spot records, language-model event replies and
event-day documents are refined into silver and gold tables, kept in a star
schema with a trading calendar, merged by key, checked for quality and answered
through three marts (daily signals, event study, category impact).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans the joins, shuffles and pushdowns.
"""

__all__ = ["session"]
