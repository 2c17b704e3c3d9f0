"""Event studies: stock returns around races versus the market, controls and non-event days."""
