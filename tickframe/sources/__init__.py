"""Readers, loaders and writers of the tick collection and its side tables."""
