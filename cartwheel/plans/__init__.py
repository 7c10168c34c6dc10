"""Runnable jobs.  Each public function takes ``(spark, data_dir)``, reads the shop tables
stored there as ``<name>.parquet`` and returns a DataFrame; jobs that write tables put them
under the session's shared checkpoint folder (see ``cartwheel.storage``)."""
