"""Preparation of language-model training data on Spark.

One module per job: text quality (``quality``), near duplicates
(``near_duplicates``), repeated passages (``repeated_passages``), benchmark
leaks (``decontamination``), personal data (``personal_data``), language-model
scores (``domain_scores``), token lengths (``token_lengths``), source mixing
(``mixing``), chat formatting (``chat``), exact vector search
(``vector_search``), frequent phrases (``phrases``), packing into sequences
(``packing``) and vector clusters (``centroids``). Each module holds the operator on DataFrames and a job
function ``(spark, data_dir)`` that runs it over a folder of Parquet tables.
"""
