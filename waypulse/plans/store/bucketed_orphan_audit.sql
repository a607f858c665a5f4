FROM {{traffic_orphan_audit}}
