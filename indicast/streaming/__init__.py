"""Structured Streaming jobs: the rates refresh from landed delivery files
and the running vaccination roll-up."""
