"""Constraint checks and scoring audits over the warehouse tables."""
