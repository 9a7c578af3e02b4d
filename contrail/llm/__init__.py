"""Operators that prepare document corpora for language-model training.

Each module holds one operator and a job of the form ``job(spark, data_dir)`` that applies it to the
stored ``documents``, ``labels`` or ``conversations`` tables."""
