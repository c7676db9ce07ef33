"""Deleted (two-way held-out) estimation of trigram probabilities on Spark.

Sub-packages:

* ``sources``   -- table readers, stage text and SequenceFile input;
* ``functions`` -- column expressions (parsing, filters, fold hash) and stop words;
* ``operators`` -- DataFrame-to-DataFrame steps of the estimation;
* ``plans``     -- whole jobs and reports that read tables from a folder;
* ``streaming`` -- the streaming and incremental forms of the jobs.
"""
