"""Readers for the archive, the submission pool, recorded feeds and the comment topic."""
