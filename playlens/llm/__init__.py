"""Operations that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to DataFrames with
its parameters, and a thin ``(spark, tables_dir)`` entry point that applies it
to a whole table.
"""
