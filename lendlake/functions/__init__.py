"""Spark SQL expression builders for months, money and buckets."""
