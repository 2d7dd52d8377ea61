"""The expensive-statement report as a DataFrame pipeline: filter, join, aggregate, enrich, rank, format."""
