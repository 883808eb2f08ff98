"""Reports and batch jobs.

A *report* takes ``(spark, source)`` and returns a DataFrame. ``source`` is an export or a store.

A *job* takes ``(spark, source, target)``. It reads the logs in ``source``, updates the ``target``
store, which is initialized from the tables in ``source``, and returns a summary of the run.
Without a target, it performs a dry run in a scratch directory.
"""
