"""Reports on volume, agents, queues, the bot, customers, contact reasons and tickets."""
