"""Readers: tables of lines, folders of text files, documents, stop lists, postings text."""
