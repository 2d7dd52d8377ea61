"""Find the most expensive SQL statements across a database fleet, using Spark."""

VERSION = "0.1.0"
