"""Reusable DataFrame operators: cleansing policies, quarantine validation, contracts and joins."""
