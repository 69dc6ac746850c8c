"""Named queries over a snapshot folder. Each is a function that takes (spark, folder) and returns a DataFrame.

Reports are computed directly from the snapshot's tables. Queries that run a job create a temporary lake over the
snapshot in the shared folder, run the job there and return its stored output. The snapshot itself is never modified.
"""
