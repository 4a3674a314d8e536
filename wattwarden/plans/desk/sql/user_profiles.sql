SELECT uid, coalesce(user_role, 'consumer') AS user_role,
       coalesce(admin_id, CASE WHEN user_role = 'admin' THEN 'ADMIN-001' END) AS admin_id,
       coalesce(meter_id, '—') AS meter_id, coalesce(area, '—') AS area, coalesce(city, '—') AS city
FROM app_users LEFT JOIN meters USING (meter_id)
