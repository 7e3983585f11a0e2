"""The budget, critic and release studies, and the analyses that validate them."""
