"""Descriptions of the models and their columns, kept on the views and tables themselves.

A column that is missing here has no declared description.
"""

from __future__ import annotations

MODEL_DESCRIPTIONS: dict[str, str] = {
    "stg_users": "Cleaned and standardized users data, excluding bots and internal users",
    "stg_visits": "Cleaned and standardized website visit data",
    "stg_conversions": "Cleaned and standardized conversion events",
    "stg_email_sent": "Cleaned and standardized sent email data",
    "stg_email_delivered": "Cleaned and standardized delivered email data",
    "stg_email_opened": "Cleaned and standardized opened email data",
    "stg_email_clicked": "Cleaned and standardized clicked email data",
    "stg_email_bounced": "Cleaned and standardized bounced email data",
    "stg_email_spam": "Cleaned and standardized spam email data",
    "stg_campaigns": "Cleaned and standardized campaign dimension data",
    "stg_campaign_performance": "Cleaned and standardized campaign performance metrics",
    "stg_campaign_cost": "Cleaned and standardized campaign cost data",
    "mart_users": "Final user profile table combining user attributes, conversion metrics and web visit behavior. One row per user.",
    "mart_email_engagement": "Email funnel metrics per user and email campaign. One row per user per email campaign.",
    "mart_campaign_analytics": "Daily campaign performance metrics including impressions, clicks, cost and conversions. One row per campaign per day.",
    "mart_subscription_funnel": "Full subscription journey per user from signup through free trial, 3-month and 12-month subscriptions. One row per user.",
    "mart_web_behavior": "Website behavior metrics per user including visits, pages viewed and conversion patterns. One row per user.",
}

COLUMN_DESCRIPTIONS: dict[str, dict[str, str]] = {
    "stg_users": {
        "user_id": "Primary key - unique user identifier",
        "email": "User email address",
        "phone": "User phone number",
        "age": "User age",
        "registration_type": "How the user registered - SSO or EMAIL",
        "user_bot": "Flag indicating if user is a bot",
        "internal_user": "Flag indicating if user is internal",
        "login_duration": "Duration in seconds of the first session",
        "signup_date": "Timestamp when user signed up",
        "signup_date_clean": "Date when user signed up",
        "trial_date": "Trial period date",
        "subscr_3m_date": "3 month subscription date",
        "subscr_12m_date": "12 month subscription date",
        "marketing_12m_subscr": "12 month marketing subscription flag",
    },
    "stg_visits": {
        "user_id": "Foreign key to stg_users",
        "visit_date": "Timestamp of the website visit",
        "webpages": "List of webpages visited during session",
    },
    "stg_conversions": {
        "user_id": "Foreign key to stg_users",
        "signup_date": "Timestamp of the conversion event",
        "conversion_type": "Type of conversion - paid or organic",
        "campaign_name": "Name of the campaign associated with conversion",
        "year_month_day": "Date of conversion truncated to day",
    },
    "stg_email_sent": {
        "user_id": "Foreign key to stg_users",
        "emails": "Email campaign name",
        "sent_email": "Timestamp when email was sent",
    },
    "stg_email_delivered": {
        "user_id": "Foreign key to stg_users",
        "emails": "Email campaign name",
        "delivered_email": "Timestamp when email was delivered",
    },
    "stg_email_opened": {
        "user_id": "Foreign key to stg_users",
        "emails": "Email campaign name",
        "open_email": "Timestamp when email was opened",
    },
    "stg_email_clicked": {
        "user_id": "Foreign key to stg_users",
        "emails": "Email campaign name",
        "clicked_email": "Timestamp when email was clicked",
    },
    "stg_email_bounced": {
        "user_id": "Foreign key to stg_users",
        "emails": "Email campaign name",
        "bounced_email": "Timestamp when email bounced",
    },
    "stg_email_spam": {
        "user_id": "Foreign key to stg_users",
        "emails": "Email campaign name",
        "spam_email": "Timestamp when email was marked as spam",
    },
    "stg_campaigns": {
        "campaign_id": "Primary key - unique campaign identifier",
        "campaign_name": "Name of the campaign",
        "campaign_status": "Current status of the campaign - active or inactive",
    },
    "stg_campaign_performance": {
        "year_month_day": "Date of the campaign performance record",
        "campaign_id": "Foreign key to stg_campaigns",
        "impressions": "Number of impressions",
        "clicks": "Number of clicks",
        "cost": "Cost of the campaign on that day",
    },
    "stg_campaign_cost": {
        "year_month_day": "Date of the cost record",
        "campaign_id": "Foreign key to stg_campaigns",
        "impressions": "Number of impressions",
        "clicks": "Number of clicks",
        "cost": "Cost of the campaign on that day",
    },
    "mart_users": {
        "user_id": "Primary key - unique user identifier",
        "email": "User email address",
        "age": "User age",
        "registration_type": "How the user registered - SSO or EMAIL",
        "signup_date": "Timestamp when user signed up",
        "signup_date_clean": "Date when user signed up",
        "trial_date": "Trial period date",
        "subscr_3m_date": "3 month subscription date",
        "subscr_12m_date": "12 month subscription date",
        "marketing_12m_subscr": "12 month marketing subscription flag",
        "total_conversions": "Total number of conversions for the user",
        "paid_conversions": "Total number of paid conversions for the user",
        "organic_conversions": "Total number of organic conversions for the user",
        "first_conversion_date": "Timestamp of the first conversion event",
        "last_campaign": "Last campaign the user was associated with",
        "acquisition_type": "Whether the user was acquired via paid or organic channel",
        "days_to_conversion": "Number of days from signup to first conversion",
        "total_visits": "Total number of website visits",
        "first_visit_date": "Timestamp of the first website visit",
        "last_visit_date": "Timestamp of the most recent website visit",
        "days_active": "Number of days between first and last visit",
    },
    "mart_email_engagement": {
        "user_id": "Foreign key to mart_users",
        "email": "User email address",
        "registration_type": "How the user registered",
        "signup_date_clean": "Date when user signed up",
        "email_campaign": "Name of the email campaign",
        "total_sent": "Total number of emails sent to user",
        "total_delivered": "Total number of emails delivered to user",
        "total_opened": "Total number of emails opened by user",
        "total_clicked": "Total number of emails clicked by user",
        "total_bounced": "Total number of emails bounced for user",
        "total_spam": "Total number of emails marked as spam by user",
        "first_sent_date": "Date of first email sent to user",
        "last_sent_date": "Date of most recent email sent to user",
        "delivery_rate": "Percentage of emails delivered out of sent",
        "open_rate": "Percentage of emails opened out of delivered",
        "click_to_open_rate": "Percentage of emails clicked out of opened",
        "bounce_rate": "Percentage of emails bounced out of sent",
        "spam_rate": "Percentage of emails marked as spam out of sent",
    },
    "mart_campaign_analytics": {
        "campaign_id": "Foreign key to stg_campaigns",
        "campaign_name": "Name of the campaign",
        "campaign_status": "Current status of the campaign",
        "year_month_day": "Date of the campaign performance record",
        "daily_impressions": "Number of impressions on that day",
        "daily_clicks": "Number of clicks on that day",
        "daily_cost": "Total cost on that day",
        "total_conversions": "Total conversions attributed to the campaign",
        "unique_users_converted": "Number of unique users converted by the campaign",
        "click_through_rate": "Percentage of impressions that resulted in a click",
        "cost_per_click": "Average cost per click",
        "cost_per_conversion": "Average cost per conversion",
    },
    "mart_subscription_funnel": {
        "user_id": "Primary key - unique user identifier",
        "email": "User email address",
        "age": "User age",
        "registration_type": "How the user registered - SSO or EMAIL",
        "marketing_12m_subscr": "12 month marketing subscription flag",
        "signup_date": "Timestamp when user signed up",
        "signup_day": "Date when user signed up",
        "signup_month": "Month when user signed up",
        "signup_year": "Year when user signed up",
        "trial_date": "Date when user started free trial",
        "has_trial": "Flag indicating if user started a free trial",
        "days_signup_to_trial": "Number of days from signup to free trial",
        "subscr_3m_date": "Date when user started 3-month subscription",
        "has_3m_subscription": "Flag indicating if user has a 3-month subscription",
        "days_trial_to_3m": "Number of days from free trial to 3-month subscription",
        "days_signup_to_3m": "Number of days from signup to 3-month subscription",
        "subscr_12m_date": "Date when user started 12-month subscription",
        "has_12m_subscription": "Flag indicating if user has a 12-month subscription",
        "days_3m_to_12m": "Number of days from 3-month to 12-month subscription",
        "days_signup_to_12m": "Number of days from signup to 12-month subscription",
        "first_paid_campaign": "First paid campaign associated with the user",
        "acquisition_type": "Whether the user was acquired via paid, organic or unknown channel",
        "funnel_stage": "Furthest stage reached in the subscription funnel",
        "subscription_status": "Current subscription status of the user",
    },
    "mart_web_behavior": {
        "user_id": "Primary key - unique user identifier",
        "email": "User email address",
        "age": "User age",
        "registration_type": "How the user registered - SSO or EMAIL",
        "signup_date": "Timestamp when user signed up",
        "login_duration": "Login duration of the user",
        "total_visits": "Total number of website visits",
        "unique_visit_days": "Number of unique days the user visited the website",
        "unique_pages_visited": "Number of unique pages visited",
        "first_visit_date": "Date of first website visit",
        "last_visit_date": "Date of most recent website visit",
        "days_between_first_last_visit": "Number of days between first and last visit",
        "visits_before_signup": "Number of visits before signing up",
        "last_visit_before_signup": "Date of last visit before signup",
        "first_visit_timestamp": "Timestamp of first visit",
        "first_visit_page": "First webpage visited",
        "days_first_visit_to_signup": "Number of days from first visit to signup",
        "first_visit_login_duration": "Login duration on first visit",
        "converted_to_trial": "Flag indicating if user converted to a free trial",
    },
}
