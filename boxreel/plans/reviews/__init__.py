"""Analyses of critics, users and the word features of reviews."""
