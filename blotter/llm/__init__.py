"""Operations for preparing language-model training data at scale.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.  Heavy work runs in Spark tasks over Arrow batches, with
numpy inside a batch; joins, grouping and ranking are Spark's own.
"""
