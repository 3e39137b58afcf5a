"""Incremental jobs over streams of ticket headers and lines."""
