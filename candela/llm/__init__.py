"""Jobs that prepare text corpora for training language models.

Each module holds one operator, a function from DataFrame to DataFrame, and
the job that applies it to a stored table.
"""
