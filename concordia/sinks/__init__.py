"""Writers: sorted postings and index text, chunk counts, and the lossless index table."""
