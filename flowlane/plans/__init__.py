"""Named jobs over a folder of flow tables.

Every public function here takes ``(spark, data_dir, ...)``, reads the tables
it needs from ``data_dir`` (``{data_dir}/{table}.parquet``) and returns a
DataFrame.  Jobs that must write (splits, copies, bundles, reports) write to a
fresh folder under the session's shared checkpoint folder unless an output
folder is given.
"""
