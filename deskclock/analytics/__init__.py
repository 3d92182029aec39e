"""Analytics built on the core model: dashboards, conversation flow, workload and contacts."""
