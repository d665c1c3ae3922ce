"""Load, audit and analyse mobile data charging records on Apache Spark."""
