"""Runnable jobs: each takes a session and a store root and returns a DataFrame.

A store root is the folder holding the hot-store tables, the archive and
the landing table (``<root>/<table>.parquet``). Parameters keep the
defaults the dashboard and the nightly jobs use.
"""

# The instant the bundled sample store was cut at; live questions default
# to it so that they are reproducible. Pass ``as_of`` for real use.
SAMPLE_AS_OF = "2026-04-16 00:00:00"
