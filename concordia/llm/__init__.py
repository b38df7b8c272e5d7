"""Preparing text for language-model training: one module per operator.

Every operator is a function from DataFrame to DataFrame; the function named in
each module's last section applies it to a folder of corpus tables. Nothing
outside this subpackage imports it.
"""
