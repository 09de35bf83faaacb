"""Reward farming detection, to run before rewards are paid out."""
