"""Load, validate and analyse a register of overdue tax debt with Apache Spark."""
