"""All jobs and reports, exposed as functions that take ``(spark, data_dir)`` and return the result.

``data_dir`` is a dataset folder (see ``cartcast.sources.dataset``). Jobs write their output to a
scratch folder that exists only for the lifetime of the application. To persist the output, call the
job in ``cartcast.plans`` or ``cartcast.streaming`` with your own output folder.
"""
