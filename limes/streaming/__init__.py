"""Incremental maintenance of the yearly violent-death table: a Structured
Streaming job over arriving death records and an idempotent merge of a new
load into the saved table."""
