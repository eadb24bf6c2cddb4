"""Operators that prepare text corpora for model training, and the jobs that apply them."""
