"""Extract the main text of web pages as their maximum-scoring subsequence."""
