"""Raw log analytics: delivery, schema drift, traffic bursts, app launches and ads."""
