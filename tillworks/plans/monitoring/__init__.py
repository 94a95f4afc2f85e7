"""Health monitoring for the webhooks, hosts and event application, based on monitor runs."""
