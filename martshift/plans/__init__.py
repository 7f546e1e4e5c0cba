"""The shop's reporting logic as DataFrame plans that transform raw events or legacy tables into marts."""
