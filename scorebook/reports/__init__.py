"""Team, innings and player reports over the warehouse tables."""
