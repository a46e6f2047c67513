"""Distributed training, persistence and scoring of click models."""
