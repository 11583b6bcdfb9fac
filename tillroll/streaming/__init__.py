"""Structured Streaming: upload ingestion and live reports over streaming receipts and lines."""
