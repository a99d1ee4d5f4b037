"""Pipelines that build and publish several outputs together."""
