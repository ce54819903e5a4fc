"""Statistical models of clicks, costs, spend and audiences."""
