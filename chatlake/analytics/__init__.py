"""Analytics reports on cities, couriers, customers and conversation flow."""
