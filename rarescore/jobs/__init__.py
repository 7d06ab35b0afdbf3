"""Jobs: one callable per report or workflow, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding one ``<table>.parquet`` per table
(``bank_train``, ``bank_test``, ``test_solution``, ``prep_train``,
``prep_test``).  Jobs that write tables or score files put them in a fresh
folder under the session's shared checkpoint folder and return what they
wrote, read back.
"""
