"""Operators that prepare text and chat logs as language-model training data.

Every operator takes DataFrames and returns DataFrames.  Steps that are read
more than once are written under the session's ``spark.checkpoint.dir``, so a
lost executor never costs more than its own tasks.
"""
