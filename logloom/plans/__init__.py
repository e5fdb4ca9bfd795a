"""End-to-end jobs.  Each public job takes ``(spark, data_dir)`` plus optional
parameters, reads the input tables from ``data_dir`` and returns a DataFrame.
Jobs that maintain stored tables keep them under the shared checkpoint folder
(see :mod:`logloom.session`)."""
