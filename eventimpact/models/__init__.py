"""The data model: staging tables, price requests, histories, the mart and daily returns."""
