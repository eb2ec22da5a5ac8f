"""Built-in jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write tables also take ``warehouse_dir``, which defaults to a new directory in the shared
scratch space set by ``spark.checkpoint.dir``. Jobs that run the declared data quality checks also take
an ``on_red`` callback, invoked for every run that fails them. The default callback logs a warning.

Terminology: a *batch* is one source file, and files are sorted by name in byte order. The *applied*
record of a change is the one kept by deduplication: the first to land, by file and then row.
An order's *history* is its applied changes sorted by ``tx_seq``, excluding those with a null sequence
number or order ID. An order is *open* if it has at least one op and none of its ops is a delete.

Where a job can be expressed in plain SQL, ``sql/<job>.sql`` holds the reference query it is tested against.
"""
