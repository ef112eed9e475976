"""Jobs that prepare text for language-model training: cleaning, deduplication,
decontamination, formatting and mixing of a document corpus.

Each module holds one operator with a general interface and a thin query
``(spark, data_dir) -> DataFrame`` that applies it to the landed tables.
Nothing outside this package imports it.
"""
