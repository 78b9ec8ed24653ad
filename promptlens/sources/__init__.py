"""Readers for the prompt tables and the file formats prompts arrive in."""
