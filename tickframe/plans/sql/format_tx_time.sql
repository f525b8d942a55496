SELECT _id, strftime(timezone('UTC', tx_time), '%Y-%m-%dT%H:%M:%SZ') AS tx_time FROM tick_updates
