SELECT action_id, meter_id, kind, report_id IS NOT NULL AS applied, report_id FROM replayed_actions
