SELECT day, api, successes, failures, is_down FROM {{api_daily_status}} WHERE calls > 0
