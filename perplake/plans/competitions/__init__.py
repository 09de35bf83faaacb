"""Leaderboards and reward lists."""
