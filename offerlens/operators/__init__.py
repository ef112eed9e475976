"""Relational operators over offers, profiles, models and scores."""
